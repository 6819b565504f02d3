"""Reports on the job market and the ingestion pipeline.

Arguments named ``offers`` have one row per offer, as returned by ``operators.current.get_current_offers``.
"""
