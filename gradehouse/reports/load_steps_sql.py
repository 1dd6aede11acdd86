"""DuckDB SQL equivalents of the individual load steps."""

from gradehouse.jobs.loading_sql import (
    DIM_EVALUATION_TYPE_SQL,
    DIM_STUDENT_SQL,
    DIM_TIME_SQL,
)
from gradehouse.plans.facts_sql import (
    FACT_GRADES_SQL,
    MEAN_EXPR,
    PASS_RATE_EXPR,
    PASS_COUNT_EXPR,
    FACTS_CTE,
)

GRADE_COUNT_SQL = "SELECT count(*) AS note_total FROM note"

MISSING_AND_PASSING_COUNTS_SQL = f"""
SELECT count(*) - count(valeur) AS valeur_null, {PASS_COUNT_EXPR} AS nb_reussites FROM note
"""

SUBJECT_ID_BOUNDS_SQL = (
    "SELECT min(id_matiere) AS min_id, max(id_matiere) AS max_id FROM note"
)

ASSESSMENT_DAYS_SQL = "SELECT date_evaluation FROM note GROUP BY date_evaluation"

GRADE_MONTHS_SQL = """
SELECT id_note, date_evaluation, CAST(year(date_evaluation) AS INT) AS annee,
       CAST(month(date_evaluation) AS INT) AS mois
FROM note
"""

GRADE_HALF_YEARS_SQL = f"""
SELECT id_note, date_evaluation, coalesce(1 + mois // 7, 2) AS semestre FROM ({GRADE_MONTHS_SQL})
"""

STUDENT_KEYS_SQL = f"SELECT id_DimEtudiant, id_etudiant FROM ({DIM_STUDENT_SQL})"

DATE_AND_TYPE_KEYS_SQL = f"""
SELECT 'dim_temps' AS dimension, CAST(date_evaluation AS VARCHAR) AS member,
       id_DimTemps AS surrogate_key
FROM ({DIM_TIME_SQL})
UNION ALL
SELECT 'dim_type_evaluation', type_evaluation, id_DimTypeEvaluation FROM ({DIM_EVALUATION_TYPE_SQL})
"""

GRADES_WITH_KEYS_SQL = f"""
SELECT id_note, id_DimTemps, id_DimTypeEvaluation
FROM note
JOIN ({DIM_TIME_SQL}) USING (date_evaluation)
JOIN ({DIM_EVALUATION_TYPE_SQL}) USING (type_evaluation)
"""

GRADES_WITH_CREDIT_SQL = """
SELECT id_note, id_matiere, coefficient AS credit FROM note JOIN matiere USING (id_matiere)
WHERE date_evaluation IS NOT NULL AND type_evaluation IS NOT NULL
"""

GRADES_WITH_CLASS_SQL = """
SELECT id_note, id_etudiant, id_classe
FROM note JOIN etudiant USING (id_etudiant) JOIN classe USING (id_classe)
"""

MARKED_FACTS_SQL = f"{FACT_GRADES_SQL} WHERE valeur IS NOT NULL"

UNMARKED_FACTS_SQL = f"{FACT_GRADES_SQL} WHERE valeur IS NULL"

PASSING_FACTS_SQL = f"{FACT_GRADES_SQL} WHERE valeur >= 10"

PASSES_PER_SUBJECT_SQL = f"""
{FACTS_CTE} SELECT id_matiere, {PASS_COUNT_EXPR} AS nb_reussites FROM marked GROUP BY id_matiere
"""

PASS_RATE_PER_STUDENT_SQL = f"""
{FACTS_CTE} SELECT id_etudiant, {PASS_RATE_EXPR} AS taux_reussite_pct FROM marked GROUP BY id_etudiant
"""

MEANS_BEFORE_ROUNDING_SQL = f"""
{FACTS_CTE}
SELECT id_etudiant, CAST(avg(valeur) AS DOUBLE) AS unrounded, {MEAN_EXPR} AS moyenne
FROM marked GROUP BY id_etudiant
"""
