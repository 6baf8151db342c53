-- The list of shape rules that a row with curve_type, x and y breaks.
CASE
    WHEN x IS NULL OR y IS NULL THEN ['null_list']
    WHEN list_min(x) = 0 AND list_max(x) = 10079 AND len(x) = len(y) AND list_unique(x) = len(x)
        THEN if(
            curve_type = 'inventory'
                OR isfinite(y[list_position(x, 0)]) AND isfinite(y[list_position(x, 10079)]),
            [], ['open_end'])
    ELSE if(list_min(x) = 0, [], ['bad_start'])
        || if(list_max(x) = 10079, [], ['bad_end'])
        || if(len(x) = len(y), [], ['length_mismatch'])
        || if(list_count(x) = len(x), [], ['null_minute'])
        || if(list_unique(x) = list_count(x), [], ['repeated_minute'])
END
