"""DuckDB equivalents of the corpus reports that can be expressed in SQL."""

ARCHIVE_ROUND_TRIP_SQL = """
with payloads as (
    select page_id, coalesce(html, '') as payload from pages
), originals as (
    select *,
        if(strlen(payload) >= 1000, max(page_id) over (partition by payload), page_id) as first
    from payloads
)
select page_id, strlen(payload) as payload_bytes, sha1(payload) as payload_digest,
    if(first = page_id, 'response', 'revisit') as record_type, nullif(first, page_id) as refers_to
from originals
"""
