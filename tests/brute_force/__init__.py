"""Plain Python versions of the jobs that take one record at a time and share no code with them.

Each public function has the name of a query, takes the tables as lists of dicts, and returns rows.
"""
