"""Fleet business logic as DataFrame transformations.

Functions named ``with_*`` preserve the rows and columns of their first argument and add columns, so a job can chain
them on the host inventory and read each input table once.
"""
