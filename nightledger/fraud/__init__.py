"""The four fraud rules, the fraud report and the investigation views."""
