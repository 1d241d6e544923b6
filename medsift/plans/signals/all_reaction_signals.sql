-- Signal scores of each drug with every listed reaction.
SELECT drug_name, term AS adverse_event, count(report_id) AS num_reports,
       count(report_id) FILTER (trim(primary_reaction, ' ') = term) AS num_as_primary,
       avg(seriousness_score) AS mean_severity,
       0.3::DOUBLE * num_reports + 0.7::DOUBLE * mean_severity AS signal_score
FROM (SELECT *, unnest(list_distinct(terms)) AS term FROM (${listed_history}))
GROUP BY drug_name, term
