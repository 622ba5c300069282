"""End-to-end batch jobs.

Each job writes tables with fixed names to the `output` directory. A rerun overwrites those tables
or resumes writing to them, leaving the rest of the directory untouched.
"""
