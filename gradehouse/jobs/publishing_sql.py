"""Expected output of the publishing jobs, in DuckDB SQL."""

from gradehouse.plans.facts_sql import FACT_GRADES_SQL, MEAN_EXPR, FACTS_CTE
from gradehouse.plans.feeds_sql import DOCUMENTS_CTE

TABLE_MIGRATION_SQL = """
SELECT id_etudiant, nom, prenom, strftime(date_naissance, '%Y-%m-%d') AS date_naissance,
       id_classe, niveau, filiere
FROM etudiant LEFT JOIN classe USING (id_classe)
"""

COLLECTION_SCAN_SQL = f"""
SELECT * EXCLUDE (id_DimTemps_Fk, id_DimTypeEvaluation_FK) FROM ({FACT_GRADES_SQL}) WHERE note >= 10
"""

DOCUMENT_UPSERT_SQL = f"""
{DOCUMENTS_CTE}, incoming AS (
    SELECT * FROM documents WHERE id_type = 'VARCHAR'
    QUALIFY id_envoi = max(id_envoi) OVER (PARTITION BY id_etudiant)
)
SELECT id_etudiant, nom, prenom, date_naissance, sexe,
       if(id_etudiant IN (SELECT id_etudiant FROM etudiant), 'replaced', 'inserted') AS outcome
FROM incoming
UNION ALL
SELECT id_etudiant, nom, prenom, strftime(date_naissance, '%Y-%m-%d'), sexe, 'kept'
FROM etudiant WHERE id_etudiant NOT IN (SELECT id_etudiant FROM incoming)
"""

STUDENT_TRANSCRIPTS_SQL = f"""
{FACTS_CTE}, lines AS (
    SELECT id_etudiant, id_matiere, libelle, count(valeur) AS nb_notes,
           count(*) - count(valeur) AS nb_missing, CAST({MEAN_EXPR} AS DECIMAL(5, 2)) AS moyenne
    FROM facts GROUP BY 1, 2, 3
), transcripts AS (
    SELECT id_etudiant,
           list(struct_pack(id_matiere, libelle, nb_notes, nb_missing, moyenne) ORDER BY id_matiere)
               AS subjects
    FROM lines GROUP BY id_etudiant
)
SELECT id_etudiant, nom, prenom, id_classe, coalesce(subjects, []) AS subjects
FROM etudiant LEFT JOIN transcripts USING (id_etudiant)
"""

GRADES_WIDE_EXPORT_SQL = f"""
{FACTS_CTE}
SELECT id_note AS id_fait, CAST(valeur AS DOUBLE) AS note, coefficient AS credit, date_evaluation,
       annee, mois, semestre, type_evaluation, id_etudiant, nom, prenom, sexe, id_matiere, libelle,
       id_classe, niveau, filiere
FROM facts
"""
