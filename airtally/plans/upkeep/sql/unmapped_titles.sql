SELECT title, samples, channel_count, viewer_sum / 6 AS hours_watched,
       CAST(count(*) FILTER (NOT is_mapped) OVER work_list AS INTEGER) AS priority,
       sum(viewer_sum) OVER work_list / nullif(sum(viewer_sum) OVER (), 0) AS coverage_after
FROM {{recent_titles}}
WINDOW work_list AS (ORDER BY is_mapped DESC, viewer_sum DESC, title)
QUALIFY NOT is_mapped
