"""DuckDB SQL equivalents of the student reports."""

from gradehouse.plans.facts_sql import (
    MEAN_EXPR,
    MEAN_CENTS_EXPR,
    FACTS_CTE,
    rounded_division_sql,
)
from gradehouse.plans.indicators_sql import STUDENT_INDICATORS_SQL

STUDENTS_AT_RISK_SQL = f"""
SELECT row_number() OVER (ORDER BY moyenne, id_DimEtudiant_FK) AS place, *
FROM ({STUDENT_INDICATORS_SQL}) WHERE moyenne < 8
"""

BOTTOM_K_STUDENTS_SQL = f"""
SELECT * REPLACE (CAST(place AS INT) AS place) FROM ({STUDENTS_AT_RISK_SQL}) WHERE place <= 5
"""

STUDENT_SEMESTER_RESULTS_SQL = f"""
{FACTS_CTE}, results AS (
    SELECT id_etudiant, annee, semestre, coalesce(max(coefficient), 0) AS credit,
           {MEAN_CENTS_EXPR} AS result
    FROM marked GROUP BY id_etudiant, annee, semestre, id_matiere
)
SELECT id_etudiant, annee, semestre, count(*) AS nb_matieres,
       CAST(sum(credit) AS BIGINT) AS credits_attempted,
       CAST(sum(if(result >= 1000, credit, 0)) AS BIGINT) AS credits_earned,
       {rounded_division_sql("sum(credit * result)", "sum(credit)")} / 100 AS weighted_mean
FROM results GROUP BY id_etudiant, annee, semestre
"""

STUDENT_PROGRESS_SQL = f"""
{FACTS_CTE}, periods AS (
    SELECT id_etudiant, annee, semestre, {MEAN_CENTS_EXPR} AS mean FROM marked GROUP BY 1, 2, 3
), runs AS (
    SELECT *, mean - lag(mean) OVER w AS change, count(*) FILTER (mean >= 1000) OVER w AS passes
    FROM periods WINDOW w AS (PARTITION BY id_etudiant ORDER BY annee, semestre)
)
SELECT id_etudiant, annee, semestre, mean / 100 AS moyenne, change / 100 AS mean_change,
       CAST(count(*) FILTER (mean < 1000) OVER run AS INT) AS failing_streak
FROM runs WINDOW run AS (PARTITION BY id_etudiant, passes ORDER BY annee, semestre)
"""

CLASS_RANKING_SQL = f"""
{FACTS_CTE}
SELECT id_etudiant, id_classe, moyenne,
       CAST(rank() OVER (PARTITION BY id_classe ORDER BY moyenne DESC) AS INT) AS class_rank,
       count(*) OVER (PARTITION BY id_classe) AS ranked_students, class_mean
FROM (SELECT id_etudiant, id_classe, {MEAN_EXPR} AS moyenne FROM marked GROUP BY 1, 2)
JOIN (SELECT id_classe, {MEAN_EXPR} AS class_mean FROM marked GROUP BY 1) USING (id_classe)
"""
