-- uses: fetched_assets as assets, stream_response_ingest as prices, catalogue_run
SELECT * FROM catalogue_run
