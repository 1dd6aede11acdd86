"""Expected output of a refresh into an empty target, in DuckDB SQL."""

from gradehouse.plans.facts_sql import PASS_COUNT_EXPR, FACTS_CTE
from gradehouse.plans.quality_sql import MISSING_RATE_AGGREGATES

GATED_COUNTS = """
SELECT 'fait_notes' AS table_name, count(*) AS row_count FROM facts
UNION ALL SELECT 'agg_moyenne_par_matiere', count(DISTINCT id_matiere) FROM marked
UNION ALL SELECT 'agg_moyenne_par_etudiant', count(DISTINCT id_etudiant) FROM marked
"""

UNGATED_COUNTS = """
SELECT 'dim_etudiant' AS table_name, count(*) AS row_count FROM etudiant
UNION ALL SELECT 'dim_enseignant', count(*) FROM professeur
UNION ALL SELECT 'dim_classe', count(*) FROM classe
UNION ALL SELECT 'dim_matiere', count(*) FROM matiere
UNION ALL SELECT 'dim_temps', count(*) FROM (SELECT DISTINCT date_evaluation FROM note)
UNION ALL SELECT 'dim_type_evaluation', count(*) FROM (SELECT DISTINCT type_evaluation FROM note)
UNION ALL SELECT 'qc_report', 1
"""

WAREHOUSE_REFRESH_SQL = f"""
{FACTS_CTE}, gated AS (
    SELECT *, (SELECT statut = 'OK' FROM (SELECT {MISSING_RATE_AGGREGATES} FROM note)) AS proceed
    FROM ({GATED_COUNTS})
)
SELECT *, 'written' AS status FROM ({UNGATED_COUNTS})
UNION ALL SELECT table_name, if(proceed, row_count, 0), if(proceed, 'written', 'skipped') FROM gated
"""

FACT_AND_INDICATOR_LOAD_SQL = f"""
{FACTS_CTE}
SELECT *, (SELECT count(*) FROM marked) AS nb_notes, (SELECT {PASS_COUNT_EXPR} FROM marked) AS nb_reussites
FROM ({GATED_COUNTS})
"""
