"""DuckDB SQL equivalents of the overview reports."""

from gradehouse.plans.facts_sql import FACT_GRADES_SQL, PASS_COUNT_EXPR, FACTS_CTE

SOURCE_CENSUS_SQL = """
SELECT count(student) AS etudiants, count(subject) AS matieres, count(grade) AS notes
FROM (
    SELECT 1 AS student FROM etudiant
    UNION ALL BY NAME SELECT 1 AS subject FROM matiere
    UNION ALL BY NAME SELECT 1 AS grade FROM note
)
"""

PASSING_GRADE_COUNT_SQL = f"""
{FACTS_CTE} SELECT count(*) AS nb_faits, {PASS_COUNT_EXPR} AS nb_reussites FROM facts
"""

GLOBAL_MEAN_SQL = (
    f"{FACTS_CTE} SELECT CAST(avg(valeur) AS DOUBLE) AS moyenne FROM marked"
)

SAMPLE_DOCUMENT_SQL = (
    f"{FACT_GRADES_SQL} WHERE id_note = (SELECT min(id_note) FROM facts)"
)
