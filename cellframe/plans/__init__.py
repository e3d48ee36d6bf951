"""End-to-end jobs that modify cell tables: loads, load schedules, maintenance and secondary indexes."""
