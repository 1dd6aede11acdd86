"""The grade quarantine and grade sheet import in DuckDB SQL."""

from gradehouse.plans.feeds_sql import TYPED_PROJECTION_SQL

GRADE_QUARANTINE_SQL = """
SELECT id_note,
       concat_ws(',',
           if(date_evaluation IS NULL, 'no_date', NULL),
           if(type_evaluation IS NULL, 'no_type', NULL),
           if(m.id_matiere IS NULL, 'unknown_subject', NULL),
           if(e.id_etudiant IS NULL, 'unknown_student', NULL),
           if(e.id_etudiant IS NOT NULL AND c.id_classe IS NULL, 'unknown_class', NULL),
           if(valeur < 0 OR valeur > 20, 'out_of_range', NULL)
       ) AS reasons,
       reasons <> 'out_of_range' AS dropped
FROM note n
LEFT JOIN matiere m ON m.id_matiere = n.id_matiere
LEFT JOIN etudiant e ON e.id_etudiant = n.id_etudiant
LEFT JOIN classe c ON c.id_classe = e.id_classe
WHERE reasons <> ''
"""

GRADE_SHEET_IMPORT_SQL = f"""
WITH judged AS (
    SELECT id_ligne, t.id_fait, t.note,
           CASE WHEN t.id_fait IS NULL THEN 'id_note'
                WHEN coalesce(trim(t.type_evaluation, ' '), '') = '' THEN 'type_evaluation'
                WHEN t.date_evaluation IS NULL THEN 'date_evaluation'
                WHEN trim(valeur, ' ') <> '' AND (
                    t.note IS NULL
                    OR coalesce(try_cast(valeur AS DECIMAL(38, 30)) NOT BETWEEN 0 AND 20, true)
                ) THEN 'valeur'
                WHEN coalesce(trim(t.id_etudiant, ' '), '') = '' THEN 'id_etudiant'
                WHEN t.id_matiere IS NULL THEN 'id_matiere' END AS reason
    FROM ({TYPED_PROJECTION_SQL}) t JOIN note_texte USING (id_ligne)
), decided AS (
    SELECT *, CASE WHEN reason IS NOT NULL THEN 'rejected'
                   WHEN id_ligne = max(id_ligne) OVER (PARTITION BY id_fait, reason) THEN 'loaded'
                   ELSE 'superseded' END AS status
    FROM judged
)
SELECT id_ligne, status, reason, if(status = 'loaded', note, NULL) AS note FROM decided
"""
