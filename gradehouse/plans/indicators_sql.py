"""DuckDB reference queries for the indicator tables."""

from gradehouse.plans.facts_sql import (
    MEAN_EXPR,
    PASS_RATE_EXPR,
    PASS_COUNT_EXPR,
    FACTS_CTE,
)

_GRADE_AGGREGATES = f"""
count(*) AS nb_notes, {MEAN_EXPR} AS moyenne,
CAST(min(valeur) AS DOUBLE) AS note_min, CAST(max(valeur) AS DOUBLE) AS note_max
"""
_PASS_AGGREGATES = (
    f"{PASS_COUNT_EXPR} AS nb_reussites, {PASS_RATE_EXPR} AS taux_reussite_pct"
)

STUDENT_AGGREGATION_SQL = f"""
SELECT id_etudiant AS id_DimEtudiant_FK, {_GRADE_AGGREGATES},
       CAST(sum(coefficient) AS BIGINT) AS credits_total, {_PASS_AGGREGATES}
FROM marked GROUP BY id_etudiant
"""

STUDENT_INDICATORS_SQL = FACTS_CTE + STUDENT_AGGREGATION_SQL

SUBJECT_INDICATORS_SQL = f"""
{FACTS_CTE}
SELECT id_matiere AS id_DimMatiere_FK, {_GRADE_AGGREGATES}, {_PASS_AGGREGATES} FROM marked GROUP BY id_matiere
"""
