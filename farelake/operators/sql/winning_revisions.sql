SELECT * FROM trip_revisions
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revised_at DESC, revision_id DESC) = 1
