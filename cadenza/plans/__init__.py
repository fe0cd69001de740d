"""Whole jobs: marts, catalogue analyses, data-quality reports, upserts and the
ingest and transform pipelines. Each job function takes ``(spark, base_dir)``
where ``base_dir`` holds the raw extract tables."""
