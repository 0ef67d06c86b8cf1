SELECT median FROM review_med
