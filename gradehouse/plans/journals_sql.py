"""DuckDB reference queries for applying the grade change journal."""

NET_CHANGES_SQL = """
SELECT * FROM note_journal
QUALIFY row_number() OVER (PARTITION BY id_note ORDER BY modifie_le DESC, id_journal DESC) = 1
"""

MERGED_GRADES_SQL = f"""
SELECT *, 'kept' AS outcome FROM note WHERE id_note NOT IN (SELECT id_note FROM note_journal)
UNION ALL BY NAME
SELECT * EXCLUDE (id_journal, modifie_le, operation),
       if(id_note IN (SELECT id_note FROM note), 'replaced', 'inserted') AS outcome
FROM ({NET_CHANGES_SQL}) WHERE operation <> 'D'
"""
