"""DuckDB SQL that recomputes the expected results of the incremental jobs from scratch."""

from gradehouse.plans.facts_sql import FACT_FIELDS, build_facts_cte
from gradehouse.plans.indicators_sql import STUDENT_AGGREGATION_SQL
from gradehouse.plans.journals_sql import MERGED_GRADES_SQL


def _build_extended_keys_sql(column: str, surrogate_key: str) -> str:
    return f"""
    SELECT {column}, row_number() OVER (ORDER BY min(arrival), {column} NULLS LAST) AS {surrogate_key}
    FROM (
        SELECT {column}, 1 AS arrival FROM note
        UNION ALL SELECT {column}, 2 FROM grades WHERE {column} IS NOT NULL
    )
    GROUP BY {column}
    """


GRADE_CHANGES_MERGE_SQL = MERGED_GRADES_SQL

INCREMENTAL_FACT_LOAD_SQL = f"""
{build_facts_cte(MERGED_GRADES_SQL)}
SELECT {FACT_FIELDS}
FROM facts
JOIN ({_build_extended_keys_sql("date_evaluation", "day_key")}) USING (date_evaluation)
JOIN ({_build_extended_keys_sql("type_evaluation", "kind_key")}) USING (type_evaluation)
"""

INCREMENTAL_STUDENT_INDICATORS_SQL = (
    build_facts_cte(MERGED_GRADES_SQL) + STUDENT_AGGREGATION_SQL
)

DIM_STUDENT_INCREMENTAL_SQL = """
WITH records AS (
    SELECT *, id_etudiant NOT IN (SELECT id_etudiant FROM etudiant) AS is_new
    FROM (SELECT * FROM etudiant UNION ALL BY NAME SELECT * FROM etudiant_journal)
    QUALIFY row_number() OVER (
        PARTITION BY id_etudiant ORDER BY modifie_le DESC NULLS LAST, id_journal DESC
    ) = 1
)
SELECT row_number() OVER (ORDER BY is_new, id_etudiant) AS id_DimEtudiant,
       id_etudiant, nom, prenom, date_naissance, sexe, is_new
FROM records
"""

DIM_STUDENT_HISTORY_SQL = """
WITH saves AS (
    SELECT *, to_json(row(nom, prenom, date_naissance, sexe, id_classe)) AS record
    FROM etudiant_journal
    QUALIFY row_number() OVER (PARTITION BY id_etudiant, modifie_le ORDER BY id_journal DESC) = 1
), starts AS (
    SELECT * FROM saves
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY id_etudiant ORDER BY modifie_le)
)
SELECT id_etudiant, CAST(row_number() OVER life AS INT) AS version,
       nom, prenom, date_naissance, sexe, id_classe,
       modifie_le AS valid_from, lead(modifie_le) OVER life AS valid_to
FROM starts WINDOW life AS (PARTITION BY id_etudiant ORDER BY modifie_le)
UNION ALL BY NAME
SELECT *, 1 AS version FROM etudiant WHERE id_etudiant NOT IN (SELECT id_etudiant FROM saves)
"""
