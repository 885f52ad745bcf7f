-- One row per entry of each feature group's list, with its 1-based position.
SELECT feature_group, CAST(i AS INTEGER) AS list_position, feature_ids[i] AS feature_id
FROM feature_groups, range(1, len(feature_ids) + 1) r(i)
