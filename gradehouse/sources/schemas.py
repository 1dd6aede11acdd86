"""Schemas of a school's operational tables and feeds. All columns except row IDs are nullable."""

GRADE_SCHEMA = (
    "id_note bigint, type_evaluation string, date_evaluation date, valeur decimal(5,2), "
    "id_etudiant string, id_matiere bigint, id_professeur bigint"
)
STUDENT_SCHEMA = (
    "id_etudiant string, nom string, prenom string, date_naissance date, sexe string, "
    "id_classe bigint"
)

SCHEMAS = {
    # Grades, students, classes, subjects and teachers. The first column is the primary key.
    "note": GRADE_SCHEMA,
    "etudiant": STUDENT_SCHEMA,
    "classe": "id_classe bigint, niveau string, filiere string",
    "matiere": "id_matiere bigint, libelle string, coefficient int",
    "professeur": "id_professeur bigint, nom string, prenom string, specialite string",
    # Junction tables: teacher to subject, and subject to class.
    "enseigner": "id_professeur bigint, id_matiere bigint",
    "concerner": "id_matiere bigint, id_classe bigint",
    # CDC journals for grades and students. A change may be delivered late or more than once.
    "note_journal": f"id_journal bigint, modifie_le timestamp_ntz, operation string, {GRADE_SCHEMA}",
    "etudiant_journal": f"id_journal bigint, modifie_le timestamp_ntz, {STUDENT_SCHEMA}",
    # Raw feeds: student JSON documents and untyped grade sheet rows.
    "etudiant_json": "id_envoi bigint, contenu string",
    "note_texte": (
        "id_ligne bigint, id_note string, type_evaluation string, date_evaluation string, "
        "valeur string, id_etudiant string, id_matiere string"
    ),
}

KEYED_TABLES = ("note", "etudiant", "classe", "matiere", "professeur")

STUDENT_DETAIL_COLUMNS = ("nom", "prenom", "date_naissance", "sexe")

# The latest change is determined by timestamp, with ties broken by the highest journal ID.
JOURNAL_ORDER = ("modifie_le", "id_journal")
