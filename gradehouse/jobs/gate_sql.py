"""DuckDB SQL for the quality report and quality gate."""

from gradehouse.plans.quality_sql import MISSING_RATE_AGGREGATES

GATE_VERDICT_SQL = f"""
SELECT 'dernier_rapport' AS _id, note_total, valeur_null, valeur_null_rate,
       CAST(0.2 AS DOUBLE) AS seuil_null_rate, statut
FROM (SELECT {MISSING_RATE_AGGREGATES} FROM note)
"""

YEAR_END_QUALITY_REPORT_SQL = f"""
SELECT _id, '2026-07-15T02:30:00.250000+00:00' AS horodatage, * EXCLUDE (_id)
FROM ({GATE_VERDICT_SQL})
"""

QUALITY_GATE_SQL = f"""
SELECT run, seuil_null_rate, valeur_null_rate,
       if(valeur_null_rate <= seuil_null_rate, 'OK', 'ANOMALIE') AS statut,
       statut = 'OK' AS proceed, if(proceed, note_total, 0) AS released_rows
FROM (
    SELECT unnest([1, 2]) AS run, unnest(CAST([0.2, 0.01] AS DOUBLE[])) AS seuil_null_rate,
           note_total, valeur_null_rate
    FROM (SELECT {MISSING_RATE_AGGREGATES} FROM note)
)
"""
