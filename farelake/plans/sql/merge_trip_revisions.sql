SELECT * EXCLUDE (VendorID) FROM revised_silver
