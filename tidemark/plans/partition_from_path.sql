-- Key folder value of each object, found by name and percent-decoded.
SELECT path, CASE WHEN regexp_matches(path, '(?:^|/)account_id=') THEN url_decode(regexp_extract(path, '(?:^|/)account_id=([^/]*?)(?:_\$folder\$)?(?:/|$)', 1)) END AS partition FROM object_listing
