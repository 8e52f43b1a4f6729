-- Each pair's daily rate and its change from the previous quoted day.
SELECT * EXCLUDE (scope) FROM published_rates WHERE scope = 'all'
