SELECT * FROM announcements
WHERE pubdate >= TIMESTAMP '2024-03-14 16:20:00' AND pubdate < TIMESTAMP '2024-03-15 16:20:00'
