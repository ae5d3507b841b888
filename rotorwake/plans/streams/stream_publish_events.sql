-- uses: publish_live_events
SELECT run_id, payload FROM publish_live_events
