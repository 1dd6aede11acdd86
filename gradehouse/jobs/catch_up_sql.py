"""DuckDB SQL that fully recomputes the facts and means after applying both journals."""

from gradehouse.plans.facts_sql import MEAN_EXPR
from gradehouse.plans.journals_sql import MERGED_GRADES_SQL
from gradehouse.plans.quality_sql import MISSING_RATE_AGGREGATES

FACTS_AFTER_JOURNALS_SQL = f"""
WITH changed AS (
    SELECT * EXCLUDE (outcome) FROM ({MERGED_GRADES_SQL})
), gate AS (
    SELECT statut = 'OK' AS passed FROM (SELECT {MISSING_RATE_AGGREGATES} FROM changed)
), grades AS (
    SELECT * FROM changed WHERE (SELECT passed FROM gate)
    UNION ALL BY NAME SELECT * FROM note WHERE NOT (SELECT passed FROM gate)
), students AS (
    SELECT * FROM (
        SELECT * FROM etudiant
        UNION ALL BY NAME SELECT * FROM etudiant_journal WHERE (SELECT passed FROM gate)
    )
    QUALIFY row_number() OVER (
        PARTITION BY id_etudiant ORDER BY modifie_le DESC NULLS LAST, id_journal DESC
    ) = 1
), facts AS (
    SELECT grades.*, id_classe, CAST(valeur * 100.0 AS BIGINT) AS cents
    FROM grades JOIN students USING (id_etudiant)
    JOIN classe USING (id_classe) JOIN matiere USING (id_matiere)
    WHERE date_evaluation IS NOT NULL AND type_evaluation IS NOT NULL
)
SELECT id_note AS id_fait, CAST(valeur AS DOUBLE) AS note, date_evaluation, type_evaluation,
       id_etudiant, id_matiere, id_classe, student_mean, subject_mean
FROM facts
JOIN (SELECT id_etudiant, {MEAN_EXPR} AS student_mean FROM facts GROUP BY 1) USING (id_etudiant)
JOIN (SELECT id_matiere, {MEAN_EXPR} AS subject_mean FROM facts GROUP BY 1) USING (id_matiere)
"""
