SELECT is_train, row_id, geo_frequency, geohash_encoded, geohash_prefix_4_enc, geohash_prefix_5_enc,
    geo_hour_encoded, geo_timeslot_encoded
FROM features
