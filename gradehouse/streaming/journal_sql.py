"""DuckDB batch queries that compute the expected final output of the journal streaming jobs."""

from gradehouse.jobs.incremental_sql import INCREMENTAL_STUDENT_INDICATORS_SQL
from gradehouse.plans.indicators_sql import STUDENT_INDICATORS_SQL
from gradehouse.plans.journals_sql import NET_CHANGES_SQL
from gradehouse.plans.quality_sql import MISSING_RATE_AGGREGATES

DAILY_QUALITY_SQL = f"""
SELECT CAST(modifie_le AS DATE) AS change_day, {MISSING_RATE_AGGREGATES}
FROM (SELECT DISTINCT * FROM note_journal WHERE operation <> 'D') GROUP BY 1
"""

LATEST_GRADE_STATES_SQL = f"""
SELECT id_note, id_journal, operation = 'D' AS deleted,
       type_evaluation, date_evaluation, valeur, id_etudiant, id_matiere
FROM ({NET_CHANGES_SQL})
"""

CURRENTLY_AT_RISK_SQL = f"""
SELECT id_DimEtudiant_FK AS id_etudiant, nb_notes, moyenne,
       id_DimEtudiant_FK NOT IN (
           SELECT id_DimEtudiant_FK FROM ({STUDENT_INDICATORS_SQL}) WHERE moyenne < 8
       ) AS newly_at_risk
FROM ({INCREMENTAL_STUDENT_INDICATORS_SQL}) WHERE moyenne < 8
"""
