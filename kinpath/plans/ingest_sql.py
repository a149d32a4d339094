"""DuckDB SQL equivalents of the ingestion queries."""

from kinpath.plans.common_sql import PAIRS, RECORDS, STATUS, UPDATES, hierarchy

DECODED_RECORDS = f"""WITH {RECORDS}
SELECT record_offset AS seq, child_id, parent_id FROM records WHERE reason IS NULL"""

REJECTED_RECORDS = f"""WITH {RECORDS}
SELECT record_offset, reason, hex(record_key) AS key_hex, hex(record_value) AS value_hex
FROM records WHERE reason IS NOT NULL"""

COMPACTED_RECORDS = """
SELECT hex(record_key) AS key_hex, hex(record_value) AS value_hex, record_offset, sent_at
FROM source_records WHERE record_key IS NOT NULL
QUALIFY record_offset = max(record_offset) OVER (PARTITION BY record_key)"""

PARSED_LINES = f"""WITH {PAIRS}
SELECT *, true AS accepted FROM pairs
UNION ALL SELECT line_no, 0, NULL, NULL, false FROM tokenized WHERE len(tokens) % 2 = 1"""

PAIR_LINEAGES = f"""WITH RECURSIVE {PAIRS}, {hierarchy("pair_updates")}
SELECT id, lineage, {STATUS} AS status FROM lineages"""

MERGE_OUTCOMES = f"""WITH {UPDATES}, {PAIRS},
kept AS (SELECT child_id, arg_max(parent_id, seq) AS old_parent_id FROM updates GROUP BY ALL),
loaded AS (SELECT child_id, arg_max(parent_id, seq) AS loaded_id FROM pair_updates GROUP BY ALL)
SELECT child_id, coalesce(loaded_id, old_parent_id) AS parent_id, old_parent_id,
       CASE WHEN old_parent_id IS NULL THEN 'inserted' WHEN loaded_id IS NULL THEN 'untouched'
            WHEN loaded_id = old_parent_id THEN 'confirmed' ELSE 'moved' END AS outcome
FROM kept FULL JOIN loaded USING (child_id)"""
