"""Query plans over the warehouse and the landing: reports, analytics and jobs."""
