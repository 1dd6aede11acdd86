"""DuckDB SQL for the indicator history, replaying the journal separately for each day."""

from gradehouse.plans.facts_sql import (
    MEAN_EXPR,
    PASS_RATE_EXPR,
    PASS_COUNT_EXPR,
    build_facts_cte,
)

_DAILY_GRADE_SNAPSHOTS_SQL = """
SELECT * FROM (SELECT DISTINCT CAST(modifie_le AS DATE) AS as_of FROM note_journal)
JOIN (SELECT * FROM note UNION ALL BY NAME SELECT * FROM note_journal)
    ON modifie_le IS NULL OR CAST(modifie_le AS DATE) <= as_of
QUALIFY operation IS DISTINCT FROM 'D' AND row_number() OVER (
    PARTITION BY as_of, id_note ORDER BY modifie_le DESC NULLS LAST, id_journal DESC
) = 1
"""

DAILY_SUBJECT_INDICATORS_SQL = f"""
{build_facts_cte(_DAILY_GRADE_SNAPSHOTS_SQL)}
SELECT as_of, id_matiere AS id_DimMatiere_FK, count(*) AS nb_notes, {MEAN_EXPR} AS moyenne,
       CAST(min(valeur) AS DOUBLE) AS note_min, CAST(max(valeur) AS DOUBLE) AS note_max,
       {PASS_COUNT_EXPR} AS nb_reussites, {PASS_RATE_EXPR} AS taux_reussite_pct
FROM marked GROUP BY as_of, id_matiere
"""
