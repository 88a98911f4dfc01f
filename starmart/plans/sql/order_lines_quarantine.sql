-- Distinct lines the fact load rejects, with the first rule each breaks.
SELECT order_id, line_no, ingested_at, reason FROM classified WHERE reason IS NOT NULL
