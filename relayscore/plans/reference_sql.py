"""Reference SQL: plain statements of what some queries return.

Each ``sql/<name>.sql`` file is a query over the tables registered as views
under their own names (``car_topic_log``, ``registrations`` and so on), written
for DuckDB so that it checks the Spark plans independently.
"""

from __future__ import annotations

from importlib import resources

# Query name -> file in sql/ holding its reference statement.
REFERENCE_FILES = {
    "topic_end_offsets": "end_offsets_per_partition",
    "latest_committed_offsets": "latest_commit_per_group_partition",
    "consumer_lag": "lag_per_group_partition",
    "resume_from_committed_offsets": "unread_by_default_group",
    "topic_backlog_scan": "whole_topic_log",
    "topic_offset_range_scan": "whole_topic_log",
    "topic_stream_source": "whole_topic_log",
    "stream_row_count": "message_count",
    "filter_predicate": "registrations_over_50",
    "label_derive": "registrations_with_label",
    "row_count": "registration_count",
    "table_replay": "registrations_three_passes",
    "payload_encode": "make_utf8_bytes",
    "invalid_utf8_messages": "invalid_utf8_payloads",
    "feature_assemble": "complete_feature_arrays",
    "events_topic_round_trip": "whole_events_table",
}


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    folder = resources.files("relayscore.plans").joinpath("sql")
    return {name: folder.joinpath(f"{file}.sql").read_text() for name, file in REFERENCE_FILES.items()}
