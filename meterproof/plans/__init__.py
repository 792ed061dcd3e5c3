"""The jobs, by subject.

Every job is a function of a session and the folder of input tables, and returns a DataFrame.
``settings`` gives the audit's parameters. Jobs that store something take ``out_dir``.

Beside the jobs lie ``.sql`` files that state what they return; see ``definitions``.
"""
