"""Expected validation results for a freshly loaded warehouse, in DuckDB SQL."""

from gradehouse.jobs.refresh_sql import GATED_COUNTS, UNGATED_COUNTS
from gradehouse.plans.facts_sql import FACTS_CTE

WAREHOUSE_CENSUS_SQL = f"{FACTS_CTE} {UNGATED_COUNTS} UNION ALL {GATED_COUNTS}"

WAREHOUSE_AUDIT_SQL = f"""
SELECT table_name,
       unnest(CASE
           WHEN table_name LIKE 'agg%' THEN ['unique key', 'matches the facts']
           WHEN table_name = 'fait_notes' THEN [
               'unique key', 'id_DimTemps_Fk resolves', 'id_DimTypeEvaluation_FK resolves',
               'id_DimEtudiant_FK resolves', 'id_DimMatiere_FK resolves', 'id_DimClasse_FK resolves'
           ]
           ELSE ['unique key']
       END) AS rule,
       row_count AS checked, CAST(0 AS BIGINT) AS violations
FROM ({WAREHOUSE_CENSUS_SQL})
UNION ALL SELECT 'fait_notes', 'keys keep their meaning', 2, 0
"""
