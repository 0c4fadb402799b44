-- Distinct trimmed, non-empty listed symbols (case kept).
SELECT DISTINCT s AS symbol FROM (
  SELECT regexp_replace(Symbol, '^\s+|\s+$', '', 'g') AS s FROM symbols) WHERE s IS NOT NULL AND s <> ''
