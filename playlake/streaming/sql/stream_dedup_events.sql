SELECT DISTINCT ts, userid, sessionid, iteminsession, page FROM log_events
