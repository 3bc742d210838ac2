WITH p AS (SELECT *, CASE WHEN likes IS NULL AND bookmarks IS NULL AND replies IS NULL THEN NULL
    ELSE coalesce(likes, 0) + coalesce(bookmarks, 0) + coalesce(replies, 0) END AS reactions FROM (SELECT *, CASE WHEN likes IS NOT NULL AND impressions IS NOT NULL AND impressions <> 0 THEN 100.0 * CAST(likes AS DOUBLE) / CAST(impressions AS DOUBLE) END AS rate_pct, CAST(date_trunc('week', CAST(posted_at AS DATE)) AS DATE) AS week FROM (SELECT DISTINCT * FROM posts)))
SELECT account_id, week, count(*) AS posts,
  arg_max(post_id, (impressions, -post_id)) FILTER (WHERE impressions IS NOT NULL) AS top_reach_post_id,
  max(impressions) AS top_reach_impressions,
  arg_max(post_id, (reactions, -post_id)) FILTER (WHERE reactions IS NOT NULL) AS top_reaction_post_id,
  CAST(max(reactions) AS BIGINT) AS top_reactions
FROM p GROUP BY 1, 2
