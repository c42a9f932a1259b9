-- Keywords per team and week.
-- uses: clean_agents, clean_calls, clean_transcripts, negative_keywords
WITH texts AS (
    SELECT team, date_trunc('week', call_date)::DATE AS week_start, acw_seconds, transcript_text,
        count(*) OVER (PARTITION BY team, week_start) AS week_calls
    FROM clean_calls JOIN clean_transcripts USING (call_id) JOIN clean_agents USING (agent_id)
)
SELECT team, week_start, keyword, count(*) AS hit_calls, count(*) / min(week_calls) AS hit_share,
    avg(acw_seconds) AS mean_acw_seconds
FROM (SELECT *, unnest((FROM negative_keywords)) AS keyword FROM texts)
WHERE contains(lower(transcript_text), keyword) GROUP BY ALL
