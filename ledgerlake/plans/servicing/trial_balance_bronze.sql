-- Every balance row, without the file path and the load time.
SELECT * REPLACE (make_timestamp(epoch_us(exported_at)) AS exported_at) FROM trial_balances
