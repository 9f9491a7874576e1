"""Ready-made jobs and reports, each a function of a session and a folder of input tables.

Those that store tables return what is then stored. Given a `root`, they maintain the lasting
warehouse there. Otherwise they fill a new one in scratch space, so they are safe to try.
"""
