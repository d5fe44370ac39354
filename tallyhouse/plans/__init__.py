"""The jobs that load the warehouse: staging, then dimensions and facts, then the marts.

Each entry point takes the landing directory and an optional warehouse directory. With a warehouse directory,
the job resumes from the progress stored there; otherwise it starts empty in the shared scratch area.
"""
