SELECT last_update FROM $feed_watermarks WHERE feed = 'transactions'
