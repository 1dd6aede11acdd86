"""DuckDB reference queries for the null rate checks and null profiles."""

from gradehouse.plans.facts_sql import ratio_sql

_MISSING_RATE_EXPR = (
    f"coalesce({ratio_sql('count(*) FILTER (valeur IS NULL)', 'count(*)', 4)}, 1)"
)

MISSING_RATE_AGGREGATES = f"""
count(*) AS note_total, count(*) FILTER (valeur IS NULL) AS valeur_null,
{_MISSING_RATE_EXPR} AS valeur_null_rate, if({_MISSING_RATE_EXPR} <= 0.2, 'OK', 'ANOMALIE') AS statut
"""

QUALITY_BY_SUBJECT_MONTH_SQL = f"""
SELECT id_matiere, CAST(year(date_evaluation) AS INT) AS annee,
       CAST(month(date_evaluation) AS INT) AS mois, {MISSING_RATE_AGGREGATES}
FROM note GROUP BY 1, 2, 3
"""

_DATES_SUBQUERY = """(
SELECT DISTINCT date_evaluation, year(date_evaluation) AS annee, month(date_evaluation) AS mois
FROM note
)"""
_PROFILED_TABLES = {
    "dim_etudiant": ("etudiant", "nom prenom date_naissance sexe"),
    "dim_enseignant": ("professeur", "nom prenom specialite"),
    "dim_classe": ("classe", "niveau filiere"),
    "dim_matiere": (
        "(SELECT libelle, coefficient AS credit FROM matiere)",
        "libelle credit",
    ),
    "dim_temps": (_DATES_SUBQUERY, "date_evaluation annee mois"),
    "dim_type_evaluation": (
        "(SELECT DISTINCT type_evaluation FROM note)",
        "type_evaluation",
    ),
}
_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{field}' AS field, "
    f"count(*) - count({field}) AS null_count, count(*) AS row_count FROM {relation}"
    for table, (relation, fields) in _PROFILED_TABLES.items()
    for field in fields.split()
)

NULL_PROFILE_SQL = f"""
SELECT *, {ratio_sql("100 * null_count", "row_count", 1)} AS null_pct
FROM ({_NULL_COUNTS_SQL}) WHERE null_count > 0
"""
