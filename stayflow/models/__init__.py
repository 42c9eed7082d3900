"""Models trained on the current bookings and reviews, using Spark ML or iterative joins."""
