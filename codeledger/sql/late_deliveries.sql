SELECT release_id, publisher_id, file_path, CAST(CAST(received_at AS DATE) - published_on AS INTEGER) AS days_late
FROM list_releases WHERE CAST(received_at AS DATE) - published_on > 30
