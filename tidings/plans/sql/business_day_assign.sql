SELECT announcement_id, pubdate, strftime(pubdate + INTERVAL 460 MINUTE, '%Y%m%d') AS dt FROM announcements
