-- One row per technology in an area.
SELECT geo_id, zip, unnest(coverage, recursive := true) FROM dim_geography
