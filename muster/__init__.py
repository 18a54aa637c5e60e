"""Spark jobs for the membership and event data of a student organisation.

Members, a calendar of events with limited seats, badges, news, a notification
outbox and a chat bot's state are plain tables.  Every change to them arrives
as a table of requests ordered by a unique ``seq``; each job turns whole tables
of requests into outcomes and new tables with DataFrame operations.
"""

DEFAULT_AS_OF = "2024-01-15T09:00:00Z"
DEFAULT_TZ = "Europe/Moscow"
