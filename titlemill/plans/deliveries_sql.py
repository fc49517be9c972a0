"""DuckDB SQL equivalents of the plans in :mod:`titlemill.plans.deliveries` that can be expressed in SQL."""

RESENT_FILES = """
    SELECT file_id, file_name, received_at,
           first_value(file_id) OVER (PARTITION BY content ORDER BY received_at, file_id) AS first_file_id,
           count(*) OVER (PARTITION BY content) AS deliveries
    FROM export_files WHERE content IS NOT NULL QUALIFY file_id <> first_file_id"""
