"""DuckDB SQL equivalents of the history reports."""

from gradehouse.plans.facts_sql import FACTS_CTE, school_year_sql

CLASS_AT_GRADE_DATE_SQL = f"""
{FACTS_CTE}, saves AS (
    SELECT id_etudiant, CAST(modifie_le AS DATE) AS day, id_classe FROM etudiant_journal
    QUALIFY row_number() OVER (
        PARTITION BY id_etudiant, day ORDER BY modifie_le DESC, id_journal DESC
    ) = 1
)
SELECT id_note AS id_fait, f.id_etudiant, date_evaluation, f.id_classe AS current_class,
       if(day IS NULL, f.id_classe, s.id_classe) AS class_then, day IS NOT NULL AS from_history
FROM facts f ASOF LEFT JOIN saves s ON f.id_etudiant = s.id_etudiant AND date_evaluation >= day
"""

CLASS_TRANSFERS_SQL = f"""
WITH saves AS (
    SELECT * FROM etudiant_journal
    QUALIFY row_number() OVER (PARTITION BY id_etudiant, modifie_le ORDER BY id_journal DESC) = 1
), moves AS (
    SELECT *, lag(id_classe) OVER (PARTITION BY id_etudiant ORDER BY modifie_le) AS former
    FROM saves WHERE id_classe IS NOT NULL
)
SELECT {school_year_sql("modifie_le")} AS school_year, a.niveau AS from_niveau,
       a.filiere AS from_filiere, b.niveau AS to_niveau, b.filiere AS to_filiere,
       count(*) AS transfers, count(DISTINCT id_etudiant) AS students
FROM moves m
LEFT JOIN classe a ON a.id_classe = m.former
LEFT JOIN classe b ON b.id_classe = m.id_classe
WHERE m.former <> m.id_classe GROUP BY 1, 2, 3, 4, 5
"""

GRADE_CORRECTIONS_SQL = """
WITH states AS (
    SELECT DISTINCT id_journal, id_note, modifie_le, if(operation = 'D', NULL, valeur) AS valeur
    FROM note_journal
    UNION ALL BY NAME SELECT id_note, valeur FROM note
), steps AS (
    SELECT id_journal, id_note, modifie_le, lag(valeur IGNORE NULLS) OVER life AS old_valeur,
           valeur AS new_valeur
    FROM states
    WINDOW life AS (PARTITION BY id_note ORDER BY modifie_le NULLS FIRST, id_journal)
    QUALIFY valeur IS DISTINCT FROM lag(valeur) OVER life
)
SELECT *, CASE WHEN new_valeur IS NULL THEN 'withdrawn'
               WHEN (old_valeur >= 10) <> (new_valeur >= 10)
               THEN if(new_valeur >= 10, 'now_passes', 'now_fails')
               ELSE if(new_valeur > old_valeur, 'raised', 'lowered') END AS effect
FROM steps WHERE old_valeur IS NOT NULL AND old_valeur IS DISTINCT FROM new_valeur
"""
