"""DuckDB SQL equivalents of the cohort reports."""

from gradehouse.plans.facts_sql import MEAN_EXPR, PASS_RATE_EXPR, FACTS_CTE

_RESULT_AGGREGATES = f"count(cents) AS nb_notes, {MEAN_EXPR} AS moyenne, {PASS_RATE_EXPR} AS taux_reussite_pct"

CLASS_INDICATORS_SQL = f"""
{FACTS_CTE}, weak AS (
    SELECT id_classe FROM marked GROUP BY id_classe, id_etudiant HAVING {MEAN_EXPR} < 8
)
SELECT c.id_classe, c.niveau, c.filiere,
       (SELECT count(*) FROM etudiant e WHERE e.id_classe = c.id_classe) AS enrolled, {_RESULT_AGGREGATES},
       (SELECT count(*) FROM weak w WHERE w.id_classe = c.id_classe) AS at_risk
FROM classe c LEFT JOIN marked m ON m.id_classe = c.id_classe
GROUP BY c.id_classe, c.niveau, c.filiere
"""

TRACK_LEVEL_CUBE_SQL = f"""
{FACTS_CTE}
SELECT CAST(grouping(filiere, niveau, annee) AS INT) AS rolled_up, filiere, niveau, annee,
       {_RESULT_AGGREGATES}, count(DISTINCT id_etudiant) AS students
FROM marked GROUP BY CUBE (filiere, niveau, annee) HAVING count(*) > 0
"""

DEMOGRAPHIC_INDICATORS_SQL = f"""
{FACTS_CTE}
SELECT sexe,
       CAST(annee - year(date_naissance) AS INT)
           - CAST(strftime(date_evaluation, '%m%d') < strftime(date_naissance, '%m%d') AS INT)
           AS age,
       {_RESULT_AGGREGATES}, count(DISTINCT id_etudiant) AS students
FROM marked GROUP BY 1, 2
"""

TRACK_GRADE_PERCENTILES_SQL = f"""
{FACTS_CTE}, sorted AS (
    SELECT filiere, annee, semestre, count(*) AS n, list(cents / 100 ORDER BY cents) AS grades
    FROM marked GROUP BY 1, 2, 3
)
SELECT filiere, annee, semestre, n AS nb_notes,
       grades[(n + 9) // 10] AS p10, grades[(n + 1) // 2] AS p50, grades[(9 * n + 9) // 10] AS p90
FROM sorted
"""

# The exact counts that approx_distinct_students estimates.
DISTINCT_STUDENTS_SQL = """
SELECT id_matiere, annee, count(*) AS nb_rows, count(DISTINCT id_etudiant) AS students
FROM (SELECT *, CAST(year(date_evaluation) AS INT) AS annee FROM note)
WHERE id_etudiant IS NOT NULL AND id_matiere IS NOT NULL AND annee IS NOT NULL
GROUP BY CUBE (id_matiere, annee) HAVING count(*) > 0
"""
