-- What the analyst views show and hide.
-- uses: run_restart_after_stop
SELECT regexp_replace(target_object, '^gold\.(dim|fact)', 'vw') AS view_name, distinct_ids AS row_count, distinct_ids,
    rows_stored - distinct_ids AS hidden_rows
FROM run_restart_after_stop WHERE starts_with(target_object, 'gold.')
