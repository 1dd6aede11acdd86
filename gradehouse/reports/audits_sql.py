"""DuckDB SQL equivalents of the audit reports."""

from gradehouse.plans.facts_sql import FACTS_CTE
from gradehouse.plans.journals_sql import MERGED_GRADES_SQL

MISSING_GRADES_SQL = (
    "SELECT * EXCLUDE (valeur, id_professeur) FROM note WHERE valeur IS NULL"
)

DUPLICATE_GRADES_SQL = """
SELECT id_etudiant, id_matiere, date_evaluation, type_evaluation, count(*) AS entries,
       min(id_note) AS first_id, max(id_note) AS last_id,
       list(valeur ORDER BY id_note)[-1] AS last_valeur, count(DISTINCT valeur) > 1 AS conflicting
FROM note
WHERE id_etudiant IS NOT NULL AND id_matiere IS NOT NULL
  AND date_evaluation IS NOT NULL AND type_evaluation IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

MISTYPED_STUDENT_IDS_SQL = """
WITH unknown AS (
    SELECT id_etudiant, count(*) AS dropped_rows FROM note ANTI JOIN etudiant USING (id_etudiant)
    WHERE id_etudiant IS NOT NULL GROUP BY 1
)
SELECT u.id_etudiant, dropped_rows, count(e.id_etudiant) AS candidates,
       if(candidates = 1, max(e.id_etudiant), NULL) AS suggested_id
FROM unknown u
LEFT JOIN etudiant e
    ON lower(trim(e.id_etudiant, ' ')) = nullif(lower(trim(u.id_etudiant, ' ')), '')
GROUP BY 1, 2
"""

SOURCE_FACT_RECONCILIATION_SQL = f"""
{FACTS_CTE}
SELECT n.id_matiere, count(*) AS source_rows, count(*) - count(f.id_note) AS dropped_rows,
       count(f.id_note) - count(f.valeur) AS null_facts, count(f.valeur) AS nb_notes,
       CAST(coalesce(sum(n.valeur), 0) AS DECIMAL(20, 2)) AS source_sum,
       CAST(coalesce(sum(f.valeur), 0) AS DECIMAL(20, 2)) AS fact_sum
FROM note n LEFT JOIN facts f ON f.id_note = n.id_note GROUP BY n.id_matiere
"""


def _foreign_key_audit_sql(child: str, parent: str) -> str:
    key = f"id_{parent}"
    return f"""
    SELECT '{child}.{key}' AS link, count(*) AS child_rows, count(*) - count(c.{key}) AS null_rows,
           count(c.{key}) - count(p.{key}) AS orphan_rows,
           count(DISTINCT c.{key}) - count(DISTINCT p.{key}) AS orphan_keys,
           (SELECT count(*) FROM {parent}) - count(DISTINCT p.{key}) AS unused_parents
    FROM {child} c LEFT JOIN {parent} p ON p.{key} = c.{key}
    """


_PARENT_TABLES = {
    "note": ("etudiant", "matiere", "professeur"),
    "etudiant": ("classe",),
    "enseigner": ("professeur", "matiere"),
    "concerner": ("matiere", "classe"),
}

REFERENTIAL_INTEGRITY_AUDIT_SQL = "UNION ALL".join(
    _foreign_key_audit_sql(child, parent)
    for child, parents in _PARENT_TABLES.items()
    for parent in parents
)


def _key_drift_sql(dimension: str, column: str) -> str:
    key_expr = f"CAST(rank() OVER (ORDER BY {column} NULLS LAST) AS INT)"
    return f"""
    SELECT '{dimension}' AS dimension, CAST({column} AS VARCHAR) AS member, old_key, new_key,
           count(*) AS nb_faits
    FROM facts
    JOIN (SELECT {column}, {key_expr} AS old_key FROM note GROUP BY 1) USING ({column})
    LEFT JOIN (SELECT {column}, {key_expr} AS new_key FROM changed GROUP BY 1) USING ({column})
    WHERE old_key IS DISTINCT FROM new_key GROUP BY ALL
    """


SURROGATE_KEY_DRIFT_SQL = f"""
{FACTS_CTE}, changed AS ({MERGED_GRADES_SQL})
{_key_drift_sql("dim_temps", "date_evaluation")}
UNION ALL {_key_drift_sql("dim_type_evaluation", "type_evaluation")}
"""
