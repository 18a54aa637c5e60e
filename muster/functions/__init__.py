"""Column expressions shared by the jobs: cleaning, JSON access, schedules, paging."""
