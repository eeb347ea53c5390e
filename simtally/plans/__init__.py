"""Individual tables of the month-to-date report, and the jobs that load and publish them."""
