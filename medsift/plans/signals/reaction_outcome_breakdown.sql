-- How often each reaction is listed with each outcome.
WITH mentions AS (
    SELECT trim(unnest(string_split(reactions, ';')), ' ') AS reaction,
           trim(unnest(string_split(reaction_outcomes, ';')), ' ') AS written
    FROM adverse_reports
)
SELECT reaction, coalesce(nullif(written, ''), 'Unknown') AS reaction_outcome,
       count(*) AS num_mentions,
       count(*) / sum(count(*)) OVER (PARTITION BY reaction) AS outcome_share
FROM mentions
WHERE reaction <> ''
GROUP BY reaction, reaction_outcome
