-- The eighteen data tables.
-- uses: gold_sources
SELECT layer, turn, table_name, upper(split_part(table_name, '_', 1)) AS source_system,
    lower(layer) || '.' || if(layer = 'Gold', gold_name, table_name) AS target_object
FROM (SELECT *, unnest(['Bronze', 'Silver', 'Gold']) AS layer FROM gold_sources)
