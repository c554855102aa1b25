WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           regexp_replace(host, '(?s)^.*@|\.?:[0-9]*$|\.$', '', 'g') AS bare_host
    FROM pages
), judged AS (
    SELECT *,
           (SELECT max({n: length(rule_host || rule_path), verdict: verdict, rule: rule_host || rule_path})
            FROM rules
            WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)) AS written,
           (SELECT max({n: length(rule_host || rule_path), verdict: verdict})
            FROM rules
            WHERE ends_with('.' || bare_host, '.' || rule_host) AND starts_with(path, rule_path)) AS bare
    FROM parts
)
SELECT page_id, host, path, written.rule, coalesce(written.verdict, bare.verdict, 'allow') AS verdict
FROM judged
