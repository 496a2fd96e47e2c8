"""Query plans over the star schema and the jobs that run them on a data folder."""
