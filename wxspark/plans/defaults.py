"""Default parameters of the scheduled reports."""

# Reporting date: the archive holds the months before this date's month.
AS_OF = "2024-03-15"
# Previous reload mark of the user list.
PREVIOUS_USERS_MARK = "2024-06-01 00:00:00"
# Creation time stamped on new location cache rows.
CACHE_FILL_AS_OF = "2025-01-01 00:00:00"
