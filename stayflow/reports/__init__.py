"""Business reports over the star schema.

Unless stated otherwise, reports deduplicate bookings, payments and reviews to their current version and use
the latest row for each dimension key. Days, weeks and months are in UTC.
"""
