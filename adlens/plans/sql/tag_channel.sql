-- Channel tags.
SELECT sessionid, 'CN' || CAST(coalesce(adplatformproviderid, 0) AS VARCHAR) AS tag, 1 AS weight FROM adlog
