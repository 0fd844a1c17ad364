-- Each map's distinct keys, with their last count and the place where they first appear.
-- uses: map_items
SELECT * EXCLUDE (visitors, nth), arg_max(visitors, nth) AS visitors, min(nth) AS nth FROM map_items GROUP BY ALL
