"""DuckDB reference queries for parsing the raw feeds."""

from gradehouse.plans.facts_sql import ratio_sql


def _try_cast_sql(expr: str, pattern: str, dtype: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {dtype}) END"


def _parse_date_sql(expr: str) -> str:
    return f"if({expr} LIKE '0000%', NULL, {_try_cast_sql(expr, '[0-9]{4}-[0-9]{2}-[0-9]{2}', 'DATE')})"


TYPED_PROJECTION_SQL = f"""
SELECT id_ligne, {_try_cast_sql("trim(id_note, ' ')", "[+-]?[0-9]+", "BIGINT")} AS id_fait,
       type_evaluation, {_parse_date_sql("trim(date_evaluation, ' ')")} AS date_evaluation,
       {_try_cast_sql("trim(valeur, ' ')", "[+-]?0*[0-9]{1,308}([.][0-9]+)?", "DOUBLE")} AS note,
       id_etudiant, {_try_cast_sql("trim(id_matiere, ' ')", "[+-]?[0-9]+", "BIGINT")} AS id_matiere
FROM note_texte
"""

# "deliveries" deduplicates the feed; "entries" keeps the last value of each key in a JSON object.
DOCUMENTS_CTE = """
WITH deliveries AS (
    SELECT DISTINCT id_envoi,
           CASE WHEN json_valid(contenu) THEN
               CASE WHEN json_type(contenu) = 'OBJECT' THEN contenu END END AS body
    FROM etudiant_json
), entries AS (
    SELECT id_envoi, e.key, e.type, e.value ->> '$' AS text FROM deliveries, json_each(body) e
    QUALIFY row_number() OVER (PARTITION BY id_envoi, e.key ORDER BY e.id DESC) = 1
), documents AS (
    SELECT id_envoi, body IS NOT NULL AS valid,
           max(type) FILTER (key = 'id_etudiant') AS id_type,
           max(text) FILTER (key = 'id_etudiant') AS id_etudiant,
           max(text) FILTER (key = 'nom') AS nom,
           max(text) FILTER (key = 'prenom') AS prenom,
           max(text) FILTER (key = 'date_naissance') AS date_naissance,
           max(text) FILTER (key = 'sexe') AS sexe
    FROM deliveries LEFT JOIN entries USING (id_envoi) GROUP BY 1, 2
)
"""

DOCUMENTS_TO_ROWS_SQL = f"""
{DOCUMENTS_CTE}
SELECT id_envoi, valid, id_etudiant, nom, prenom, {_parse_date_sql("date_naissance")} AS date_naissance, sexe
FROM documents
"""

DOCUMENT_FIELD_PROFILE_SQL = f"""
{DOCUMENTS_CTE}, counts AS (
    SELECT key AS field, (SELECT count(body) FROM deliveries) AS documents, count(*) AS present,
           count(*) FILTER (type = 'NULL') AS null_count
    FROM entries GROUP BY key
)
SELECT *, {ratio_sql("100 * null_count", "documents", 1)} AS null_pct FROM counts
"""
